"""Entry point for ``python -m daybook`` and spark-submit."""

from daybook.cli import main

main()
