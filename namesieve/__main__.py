"""Entry point for ``python -m namesieve`` and ``spark-submit``."""

from namesieve.cli import main

if __name__ == "__main__":
    main()
