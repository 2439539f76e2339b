"""Replay both feeds as a single change script, with the same result as executing its statements sequentially.

``script`` orders the statements, ``verdicts`` determines which of them commit, and ``job`` writes the tables.
"""
