"""Point-in-time donor features and gift-size modelling on Spark.

The package rebuilds what was true of each household at the end of a chosen
fiscal year from raw advancement extracts (gift ledger, contact points,
prospect records, ratings, assignments, engagements, events, tasks), attaches
the following two years of giving as targets, and prepares, fits and diagnoses
regression models on that snapshot.

Layout:
    config      run parameters and code lists
    sources     table schemas, readers, ledger ingestion and validation
    functions   column helpers (fiscal years, partial dates, dollar labels)
    operators   generic DataFrame operators (pivots, top-1, ranking, quantiles)
    plans       feature blocks and reports built from the operators
    ml          model frame, folds, fits and diagnostics
    streaming   Structured Streaming jobs over arriving postings and reports
    jobs        entry points taking (spark, data_dir) that read the tables
"""

from givesnap.config import RunParams

__all__ = ["RunParams"]
