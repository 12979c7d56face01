"""A small test corpus covering edge cases. Its languages, insults and URLs are synthetic."""

from __future__ import annotations

import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er ing ed wh ou ly an st the".split(),
    "de": "sch ei ung ü ch keit ge ä zu der".split(),
    "el": "τα οι ση μο κα πο λι ντ".split(),
}
INSULTS = ("blockhead", "nitwit", "dolt", "oafish")
FOOTER = "All rights reserved by the publisher of this made-up page."


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def insert_words(rng: random.Random, text: str, extra_words: list[str]) -> str:
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "12 + 30 = 42",
        "one",
        "One\N{NO-BREAK SPACE}TWO  three\x1cfour",
        "É é İ ß ẞ \N{KELVIN SIGN} 日本語 😀 e\N{COMBINING ACUTE ACCENT} \x00",
        "it's <|endoftext|> we'll  'D",
        "x" * 3000,
        generate_text(rng, 30_000),
    ]


def generate_documents() -> list[dict]:
    """Generate documents (every seventh toxic, every fifth with the footer), then append duplicates and edge cases."""
    rng, rows = random.Random(1), []
    for doc_id in range(420):
        lang = rng.choice(["en", "en", "de", "el"])
        text = generate_text(rng, rng.randint(8, 400), lang)
        text = (
            insert_words(rng, text, rng.choices(INSULTS, k=2))
            if doc_id % 7 == 0
            else text
        )
        rows.append(
            (
                text
                + f"\n {FOOTER.upper() if doc_id % 2 else FOOTER}\t"
                * (doc_id % 5 == 0),
                lang,
            )
        )
    original = generate_text(rng, 1500)
    rows += [(original, "en"), (original, "en"), (original.upper(), None)]
    rows += [
        (insert_words(rng, original, ["also"] * n_edits), "en")
        for n_edits in (1, 1, 1, 2, 2, 3, 5, 400)
    ]
    rows += [(text, "en") for text in edge_case_texts()]
    sources = ["web"] * 4 + ["Wiki", "books", "ärchive", None]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": sources[doc_id % 8],
            "n_chars": len(text or ""),
        }
        for doc_id, (text, lang) in enumerate(rows)
    ]


def _generate_embeddings() -> pa.Table:
    rng = random.Random(2)
    vectors = [
        [rng.choice([0.0, 0.01, -0.01, 0.3, -0.5]) for _ in range(6)]
        for _ in range(130)
    ]
    edge_cases = {
        3: None,
        20: [0.5, None],
        40: [nan],
        41: [inf, 0.0],
        60: [],
        80: [0.0] * 6,
        81: [0.9] * 9,
    }
    embedding = pa.array(
        [edge_cases.get(index, vector) for index, vector in enumerate(vectors)],
        pa.list_(pa.float32()),
    )
    return pa.table({"vec_id": range(-20, 110), "embedding": embedding})


def _generate_pages() -> pa.Table:
    hosts = ["org", "Example.ORG", "a.b.example.org", "notexample.org", ".org"]
    hosts += ["x.com", "telecom", "x.com:80", "É.com", ""]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/1",
        "/en/12?x=/de/",
        "/en/2",
        "/fr/a#b",
        "/de/\n",
        "?/de/",
        "#/fr/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "a?b=://x.com/de/://y.org/",
        "http://" + "a." * 5000 + "com/de/" + "x" * 9000,
    ]
    return pa.table({"page_id": range(len(urls)), "url": urls})


def write_tables(folder: Path) -> None:
    labels = [
        {"doc_id": doc_id, "toxic": None if doc_id == 1 else int(doc_id % 7 == 0)}
        for doc_id in range(-3, 400)
    ]
    tables = {
        "documents": pa.Table.from_pylist(generate_documents()),
        "labels": pa.Table.from_pylist(labels),
        "embeddings": _generate_embeddings(),
        "pages": _generate_pages(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
