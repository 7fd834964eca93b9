"""Entry point for ``python -m onblock`` and ``spark-submit``."""

from onblock.cli import main

main()
