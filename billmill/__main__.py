"""CLI entry point for ``python -m billmill`` and spark-submit."""

from billmill.cli import main

if __name__ == "__main__":
    main()
