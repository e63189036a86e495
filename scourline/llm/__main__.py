"""``python -m scourline.llm QUERY --source FOLDER`` runs one corpus query."""

from scourline.cli import main
from scourline.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
