"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyward.llm.tokenizing import resolve_vocabulary_path

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id row key size block shard n_words n_lines kept copies length offset fingerprint".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "  Leading and trailing \x0b space\x0c ",
    "no\xa0break\u2003here\x85 either\u2028 \n \xa0 \u3000 end",
    "e\u0301 é \u0301 İstanbul ΟΔΟΣ ß 東京 🙂🙂 \x00 \x1c nul",
    "It's 12,345 o'clock <|endoftext|>and<|startoftext|> <|ENDOFTEXT|>  we'll see\r\n\r\n  \tok",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words, vocab_size=5000):
    """Generate `num_words` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    return (
        " ".join(
            f"w{rng.randrange(vocab_size)}{'.' * (i % 9 == 8)}"
            for i in range(num_words)
        )
        + "."
    )


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("x"))
    )


def index_by_id(rows, *columns):
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    collected = rows.select(rows.columns[0], *columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: tuple(row[1:]) for row in collected}


def with_null_and_duplicate_ids(texts):
    """Return rows that reduce to `texts` after dropping null IDs and keeping the greatest row per ID."""
    (first_id, text), *_ = texts.items()
    return [
        *texts.items(),
        (first_id, text),
        (first_id, None),
        (None, text),
        (None, None),
    ]


def summarize_components(ids, is_linked):
    """Map each ID to (degree, minimum ID of its connected component, is that minimum) by brute force."""
    neighbours = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {
        node: (len(neighbours[node]), component_ids[node], component_ids[node] == node)
        for node in ids
    }


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def token_ids(text, name="byte_bpe_50k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
