"""CLI entry point for `python -m martflow` and spark-submit."""

from martflow.cli import main

if __name__ == "__main__":
    main()
