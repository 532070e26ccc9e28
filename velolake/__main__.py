"""Entry point for ``python -m velolake`` and ``spark-submit``."""

from velolake.cli import main

if __name__ == "__main__":
    main()
