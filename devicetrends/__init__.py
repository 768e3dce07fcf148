"""Weekly active-device reports over package-repository check-ins, on Apache Spark.

Start with ``devicetrends.jobs`` (one function per report, taking a session and
a folder of tables) or with the building blocks in ``sources``, ``operators``,
``functions``, ``plans`` and ``streaming``.
"""
