"""Entry point for ``python -m tableferry``."""

from tableferry.cli import main

if __name__ == "__main__":
    main()
