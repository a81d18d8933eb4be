"""CLI entry point. Run ``python -m tillwatch`` or pass this file to ``spark-submit``."""

from tillwatch.cli import main

if __name__ == "__main__":
    main()
