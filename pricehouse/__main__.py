"""Entry point for ``python -m pricehouse`` and for spark-submit."""

from pricehouse.cli import main

main()
