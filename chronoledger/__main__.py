"""Entry point for ``python -m chronoledger`` and ``spark-submit``."""

from chronoledger.cli import main

if __name__ == "__main__":
    main()
