"""Run the CLI with ``python -m indexloom`` or ``spark-submit``."""

from indexloom.cli import main

if __name__ == "__main__":
    main()
