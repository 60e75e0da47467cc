"""Small invented corpora with awkward rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "the of river stone morning and letter glass under walks old seven Über niño été 北京".split()


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def rows():
    """Exact and near copies, shared lines and passages, and odd texts."""
    base, passage = prose(300, 1), prose(120, 2)
    texts = [None, "", " ", "\n\n", "one", "two words", base, base, base + " end", "x " + base.upper()]
    texts += [f"{prose(60, i)}\nSubscribe now!\n{passage}\n{prose(60, 50 + i)}" for i in range(12)]
    texts += ["ab" * 20_000, "tion " * 3_000, prose(12_000, 3), "mail a@b.co_x@d.com +1 (555) 010-9999 <|endoftext|>"]
    found = [(i, t, "en" if i % 3 else None, "s1" if i % 4 else None) for i, t in enumerate(texts)]
    return found + [found[6]]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
