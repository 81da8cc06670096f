import pytest

from tests.llm.corpus import generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """A small corpus with nulls, duplicates and a leaked benchmark item."""
    multiline_text = "\n".join(generate_text(i, 12) for i in range(6))
    texts = [
        None,
        "",
        " \n",
        "42",
        multiline_text,
        multiline_text,
        f"{multiline_text}\n\nmore",
        f"{generate_text(9, 40)} {multiline_text}",
    ]
    texts += [generate_text(20 + i, 10 * i, "ou") for i in range(1, 12)] + [
        "\u00c9\u00c9 $$ " * 30
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (i, text, ["ka", "ou", None][i % 3], ["a", "b", "a", None][i % 4], None)
            for i, text in enumerate(texts)
        ],
        labels=[(i, [0, 1, None][i % 3], [0, None][i % 2]) for i in range(30)],
        benchmark=[
            (10, generate_text(2, 12)),
            (9, generate_text(2, 3)),
            (None, "42"),
            (3, None),
        ],
        pages=[
            (1, None, None),
            (2, "http://a.org/en/3/", None),
            (3, "x://y/" + "9" * 30, ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
