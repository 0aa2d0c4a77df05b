import pytest

from tests.llm.support import TextGenerator


@pytest.fixture
def prose():
    return TextGenerator(seed=7)


@pytest.fixture
def corpus(table):
    """Return a factory that builds a documents DataFrame from texts or (doc_id, text) pairs.

    Plain texts use their zero-based position as the ID. Extra columns are named after the
    operators' intermediate and output columns to expose name collisions.
    """
    colliding_columns = (
        "score",
        "shard",
        "row",
        "kept",
        "matches",
        "ids",
        "root",
        "`odd.name`",
    )

    def create_docs_df(*docs):
        docs_with_ids = [
            doc if isinstance(doc, tuple) else (doc_id, doc)
            for doc_id, doc in enumerate(docs)
        ]
        schema = "doc_id long, " + ", ".join(
            f"{name} string" for name in ("text", *colliding_columns)
        )
        return table(
            schema,
            *((*doc, *["extra"] * len(colliding_columns)) for doc in docs_with_ids),
        )

    return create_docs_df
