"""Entry point for ``python -m gaugewatch`` and for ``spark-submit``."""

from gaugewatch.cli import main

if __name__ == "__main__":
    main()
