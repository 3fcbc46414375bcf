"""Spark jobs for insurance broker commission accounting.

``functions``  column expressions: safe casts, business keys, fixed-width fields
``sources``    input tables, inbound text files and the warehouse that jobs write to
``operators``  stateless DataFrame-to-DataFrame business logic
``jobs``       restartable jobs that commit operator results to the warehouse
``streaming``  the file loaders as Structured Streaming queries
``plans``      named queries that run one job or report over a directory of tables
``llm``        optional text corpus preprocessing operators; no other package here depends on them
"""

__version__ = "0.1.0"
