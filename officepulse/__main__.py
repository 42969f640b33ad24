"""CLI entry point: ``python -m officepulse --help``."""

from officepulse.cli import main

if __name__ == "__main__":
    main()
