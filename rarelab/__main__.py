"""Entry point for ``python -m rarelab`` and ``spark-submit``."""

from rarelab.cli import main

if __name__ == "__main__":
    main()
