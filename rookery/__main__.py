"""Entry point for ``python -m rookery`` and ``spark-submit``."""

from rookery.cli import main

if __name__ == "__main__":
    main()
