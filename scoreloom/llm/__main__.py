"""Entry point for ``python -m scoreloom.llm`` and ``spark-submit``."""

from scoreloom.llm.cli import main

if __name__ == "__main__":
    main()
