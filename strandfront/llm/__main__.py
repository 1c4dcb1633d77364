"""Entry point for ``python -m strandfront.llm``."""

from strandfront.llm.cli import main

if __name__ == "__main__":
    main()
