"""Entry point for ``python -m tillwright.llm``."""

from tillwright.llm.cli import main

if __name__ == "__main__":
    main()
