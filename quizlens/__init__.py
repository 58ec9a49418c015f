"""quizlens: before-and-after assessment and survey analytics on Spark.

The library reads quiz and survey exports (as tables or as a folder of
workbooks), conforms them into one typed response table and computes
participant scores, score changes and percentiles, question and topic
difficulty, Likert-scale construct metrics and feedback word counts as
``DataFrame -> DataFrame`` operators.  The ``plans`` package composes them
into reporting and ingest jobs; ``streaming`` keeps results current while
exports arrive.
"""

__version__ = "0.1.0"
