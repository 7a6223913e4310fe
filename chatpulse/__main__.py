"""Entry point for `python -m chatpulse` and for spark-submit."""

from chatpulse.cli import main

if __name__ == "__main__":
    main()
