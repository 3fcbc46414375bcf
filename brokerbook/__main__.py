"""Entry point for ``python -m brokerbook`` and ``spark-submit``."""

from brokerbook.cli import main

main()
