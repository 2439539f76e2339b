"""Jobs that train on the shop's history up to a cutoff and are evaluated on the data after it.

Each job takes ``(spark, source, output)``, writes its predictions and a one-row metrics table named
``<predictions>_scores`` to ``output``, and returns the predictions.
"""
