"""Entry point for ``python -m headworks`` and ``spark-submit``."""

from headworks.cli import main

if __name__ == "__main__":
    main()
