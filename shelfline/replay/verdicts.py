"""Determine which statements commit by validating them in parallel, with the same result as serial execution.

This is a fixed-point iteration. Assuming that a given set of statements commits determines the state at
every point of the script, so each statement can be validated against the state just before it, which gives
the next assumption. An outcome depends only on earlier statements, so each iteration corrects at least the
first wrong outcome, and the fixed point is the serial result.

Only the first iteration validates the whole script. Later ones revalidate just the primary keys and
constraint keys affected by a changed outcome, and retain the violations found for all other keys.

The number of iterations is bounded by the longest chain of outcomes that invalidate one another. Two kinds
of chain are resolved in one iteration by pointer jumping. A statement that fails only because it matches no
row is kept as a no-op key update or delete, so chains of key updates can be traced to the original row. And
where each statement conflicts only with the previous one, as overlapping resends do, every second one commits.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, get, lit

from shelfline.operators.frames import first_per_key, union_all
from shelfline.operators.graphs import resolve_chains
from shelfline.operators.joins import attach
from shelfline.operators.running import lookup_max_as_of
from shelfline.replay.facts import NO_SUCCESSOR, REKEY_TOKEN, ScriptFacts
from shelfline.sources.scratch import ScratchSpace

_log = logging.getLogger(__name__)

# In priority order: a failed statement is reported with the first reason that applies.
FAILURE_REASONS = (
    "malformed",
    "mistyped",
    "unknown_op",
    "no_match",
    "not_null",
    "length",
    "check",
    "payment_method",
    "immutable",
    "default_book",
    "primary_key",
    "unique",
    "foreign_key",
    "blocked",
    "duplicate_review",
)
_MAX_SEQ = 2**63 - 1
_REVIEW_KEY_SQL = "concat(topic, ':', book) AS key"
# If only one statement has touched a key so far, it is the sole cause of any conflict on that key.
_SEQ_BOUNDS_SQL = ("-seq AS minus_first", "seq AS last")
_CAUSE_SQL = "IF(last = -minus_first AND last > 0, last, NULL) AS cause"


@dataclass(frozen=True)
class ReplayHistory:
    """The execution history of a script, given an assumption about which statements commit."""

    found: DataFrame
    """Each lookup with the matched row's ``token`` (null if none) and whether its statement is rejected (``barred``)."""
    first_books: DataFrame
    """The ``token`` of the first book to hold each primary ``key``, and the ``seq`` at which it took that key."""
    heirs: DataFrame
    """Each successor (``heir``) that a deleted ``book``'s reviews are reassigned to, and from which seq (``since``)."""

    def until(self, last: int) -> ReplayHistory:
        """Return the history up to and including statement ``last``. Later statements cannot affect it."""
        in_range = col("seq") <= last
        return ReplayHistory(
            self.found.filter(in_range),
            self.first_books.filter(in_range),
            self.heirs.filter(f"since <= {last}"),
        )

    @property
    def deaths(self) -> DataFrame:
        """The ``token`` of each deleted row, and the seq of the statement that deleted it (``died``)."""
        return _find_deletions(self.found)

    @property
    def hosts(self) -> DataFrame:
        """The parent ``book`` of reviews written at ``seq`` that reference ``key``, effective from ``since``.

        A stored review belongs to the first book to hold its key. For an orphaned review, that book appears later.
        """
        parents = self.found.filter(
            "role = 'foreign_key' AND key LIKE 'books:%' AND token IS NOT NULL"
        )
        stored_review_parents = self.first_books.selectExpr(
            "0L AS seq", "key", "token AS book", "seq AS since"
        )
        return stored_review_parents.union(
            parents.selectExpr("seq", "key", "token AS book", "seq AS since")
        )


def resolve_outcomes(
    facts: ScriptFacts, scratch: ScratchSpace
) -> tuple[DataFrame, ReplayHistory]:
    """Return the ``seq`` and ``reason`` of each failed statement, and the history of books and reviews."""
    # A stored row's reference to a book is never released, so the statements it blocks are known to fail up front.
    blocked = facts.wants.join(
        facts.claims.filter("seq = 0 AND token IS NULL"), "key", "left_semi"
    )
    known_failures = (
        facts.faults.filter("reason <> 'no_match'")
        .select("seq")
        .union(blocked.select("seq"))
    )
    assumed_failures = scratch.table(
        known_failures.distinct().withColumn("barred", lit(True))
    )
    violations = None
    changed = None
    for iteration in count(1):
        with ScratchSpace(assumed_failures.sparkSession) as iteration_scratch:
            for table in (assumed_failures, violations, changed):
                if table is not None:
                    scratch.keep(table, until=iteration_scratch)
            if changed is None:
                scoped_facts, retained_violations = facts, facts.faults
            else:
                affected_keys = facts.affected_by(changed, iteration_scratch)
                scoped_facts, retained_violations = facts.about(
                    affected_keys
                ), violations.join(affected_keys, "key", "left_anti")
            new_violations = _objections(
                scoped_facts,
                _build_history(scoped_facts, assumed_failures, iteration_scratch),
                assumed_failures.filter("barred"),
                iteration_scratch,
            )
            violations = scratch.table(union_all([new_violations, retained_violations]))
            previous_failures, assumed_failures = assumed_failures, scratch.table(
                _update_assumed_failures(violations, iteration_scratch)
            )
            changed = scratch.table(
                previous_failures.union(assumed_failures)
                .groupBy("seq", "barred")
                .count()
                .filter("count = 1")
            )
        n_changed = changed.count()
        _log.info("pass %d changed %d verdicts", iteration, n_changed)
        if not n_changed:
            break
    key_filter = "key LIKE 'books:%' OR key LIKE 'reviews:%'"
    book_review_facts = replace(
        facts,
        lookups=facts.lookups.filter(key_filter),
        placements=facts.placements.filter(key_filter),
    )
    rank = array_position(lit(list(FAILURE_REASONS)), col("reason"))
    failures = violations.groupBy("seq").agg(
        get(lit(list(FAILURE_REASONS)), F.min(rank).cast("int") - 1).alias("reason")
    )
    return scratch.table(failures), _build_history(
        book_review_facts, assumed_failures, scratch
    )


def _update_assumed_failures(violations: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the statements to assume failed next, each either rejected (``barred``) or a no-op key update.

    In a chain of conflicts, every second statement is left out because the one it conflicts with fails.
    """
    failures = scratch.table(
        violations.groupBy("seq")
        .agg(
            expr("bool_or(reason <> 'no_match') AS barred"),
            expr("bool_or(idle_move) AS idle_move"),
            expr(
                "IF(count(cause) = count(*) AND min(cause) = max(cause), min(cause), NULL) AS cause"
            ),
        )
        .filter("barred OR idle_move")
    )
    conflict_edges = failures.selectExpr("seq AS node", "cause AS target").dropna()
    conflict_edges = conflict_edges.join(
        failures.selectExpr("seq AS target"), "target", "left_semi"
    )
    if not conflict_edges.isEmpty():
        unblocked = (
            resolve_chains(conflict_edges, scratch)
            .filter("hops % 2 = 1")
            .selectExpr("node AS seq")
        )
        failures = failures.join(unblocked, "seq", "left_anti")
    return failures.select("seq", "barred")


def _build_history(
    facts: ScriptFacts, assumed_failures: DataFrame, scratch: ScratchSpace
) -> ReplayHistory:
    """Build the history in which each of ``assumed_failures`` is rejected (``barred``) or a no-op key update."""
    placements = facts.placements.join(assumed_failures, "seq", "left").filter(
        "barred IS NOT TRUE"
    )
    # A key update that is assumed to be a no-op must not mask the row that already held the target key.
    key_versions = placements.selectExpr(
        "key",
        "seq",
        "struct(seq, token) AS latest",
        "IF(barred IS NULL OR token IS NULL, struct(seq, token), NULL) AS firm",
        *_SEQ_BOUNDS_SQL,
    )
    matches = lookup_max_as_of(key_versions, facts.lookups).withColumn(
        "token", coalesce("firm.token", "latest.token")
    )
    lookup_results = scratch.table(
        matches.selectExpr("seq", "key", "role", "token", _CAUSE_SQL).join(
            assumed_failures, "seq", "left"
        )
    )
    book_placements = placements.drop("barred").filter("key LIKE 'books:%'")

    rekey_edges = lookup_results.filter("role = 'moved'").selectExpr(
        f"{REKEY_TOKEN} AS node", "coalesce(token, '') AS target"
    )
    if not rekey_edges.isEmpty():
        origins = resolve_chains(rekey_edges, scratch).selectExpr(
            "node AS token", "target AS origin"
        )
        lookup_results = scratch.table(_resolve_tokens(lookup_results, origins))
        book_placements = _resolve_tokens(book_placements, origins)
    successors = (
        _find_transitive_successors(lookup_results, scratch)
        if facts.default_may_go
        else _find_direct_successors(lookup_results)
    )
    return ReplayHistory(
        lookup_results,
        first_per_key(book_placements.dropna(), ["key"], ["seq"]),
        successors,
    )


def _resolve_tokens(rows: DataFrame, origins: DataFrame) -> DataFrame:
    joined = rows.join(origins, "token", "left")
    return joined.withColumn("token", expr("nullif(coalesce(origin, token), '')")).drop(
        "origin"
    )


def _find_direct_successors(lookup_results: DataFrame) -> DataFrame:
    successors = lookup_results.filter(
        "role = 'heir' AND token IS NOT NULL"
    ).selectExpr("token AS heir", "seq AS since")
    return (
        _find_deletions(lookup_results)
        .toDF("book", "since")
        .join(successors, "since")
        .select("book", "heir", "since")
    )


def _find_transitive_successors(
    lookup_results: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the transitive closure of successors, since a re-keyed default book can itself be deleted.

    Each iteration doubles the length of the chains covered.
    """
    successors = scratch.table(_find_direct_successors(lookup_results))
    while True:
        two_hop_paths = successors.join(
            successors.toDF("heir", "next_heir", "later"), "heir"
        ).filter("later > since")
        new_successors = two_hop_paths.select("book", "next_heir", "later").subtract(
            successors
        )
        if new_successors.isEmpty():
            return successors
        successors = scratch.table(successors.union(new_successors))


def _objections(
    facts: ScriptFacts, history: ReplayHistory, barred: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each violation in this history, with its ``reason`` and its ``key``: a primary key, constraint key or topic."""
    lookup_violations = history.found.filter(
        "role <> 'heir' AND (role = 'primary_key') = (token IS NOT NULL)"
    ).selectExpr(
        "seq",
        "key",
        "IF(role IN ('primary_key', 'foreign_key'), role, 'no_match') AS reason",
        "role = 'moved' AS idle_move",
        "IF(role = 'primary_key', cause, NULL) AS cause",
    )
    reviews = scratch.table(
        _with_deletion_seq(
            attach(facts.reviews, history.hosts, ["seq", "key"], "inner"), history
        )
    )
    claims = (
        _with_deletion_seq(facts.claims.join(barred, "seq", "left_anti"), history)
        .select("key", "seq", "died")
        .union(_build_review_claims(reviews.join(barred, "seq", "left_anti"), history))
        .groupBy("key", "seq")
        .agg(F.max("died").alias("held_until"))
    )
    conflict_checks = facts.wants.withColumn("topic", col("key")).unionByName(
        _build_review_conflict_checks(reviews, facts, history)
    )
    conflicts = lookup_max_as_of(
        claims.selectExpr("*", *_SEQ_BOUNDS_SQL), conflict_checks
    ).filter("held_until > seq")
    return union_all(
        [
            lookup_violations,
            conflicts.selectExpr("seq", "topic AS key", "reason", _CAUSE_SQL),
        ]
    )


def _find_deletions(lookup_results: DataFrame) -> DataFrame:
    deletes = lookup_results.filter(
        "role = 'deleted' AND token IS NOT NULL AND barred IS NOT TRUE"
    )
    return deletes.selectExpr("token", "seq AS died")


def _with_deletion_seq(rows: DataFrame, history: ReplayHistory) -> DataFrame:
    return rows.join(history.deaths, "token", "left").withColumn(
        "died", coalesce("died", lit(_MAX_SEQ))
    )


def _build_review_claims(reviews: DataFrame, history: ReplayHistory) -> DataFrame:
    """Return the (topic, book) keys that each review holds: for its own book, and for each successor once reassigned."""
    reassigned = (
        reviews.drop("since")
        .join(history.heirs, "book")
        .withColumn("book", col("heir"))
    )
    return union_all(
        rows.selectExpr(_REVIEW_KEY_SQL, "since AS seq", "died")
        for rows in (reviews, reassigned)
    )


def _build_review_conflict_checks(
    reviews: DataFrame, facts: ScriptFacts, history: ReplayHistory
) -> DataFrame:
    """Build the checks that a new review is unique per customer and book, and a book deleted with no successor has no reviews."""
    checks = reviews.filter(f"seq > 0 AND topic <> {NO_SUCCESSOR}")
    checks = checks.selectExpr(
        "seq", "topic", "book", "'duplicate_review' AS reason"
    ).distinct()
    if facts.default_may_go:
        missing_successors = history.found.filter("role = 'heir' AND token IS NULL")
        deletes = history.found.filter("role = 'deleted' AND token IS NOT NULL").join(
            missing_successors, "seq", "left_semi"
        )
        checks = checks.union(
            deletes.selectExpr("seq", NO_SUCCESSOR, "token", "'foreign_key'")
        )
    return checks.selectExpr("seq", "topic", _REVIEW_KEY_SQL, "reason")
