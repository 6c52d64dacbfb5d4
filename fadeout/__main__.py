"""Entry point for ``python -m fadeout``."""

from fadeout.cli import main

main()
