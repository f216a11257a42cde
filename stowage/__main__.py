"""Entry point for ``python -m stowage`` and for ``spark-submit``."""

from stowage.cli import main

if __name__ == "__main__":
    main()
