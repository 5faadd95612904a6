"""Entry point for ``python -m lineflow``."""

from lineflow.cli import main

main()
