"""Entry point for ``python -m daybook.llm``."""

from daybook.llm.cli import main

if __name__ == "__main__":
    main()
