"""Small made-up tables for the corpus operators, with the odd rows that real ones have."""

import random

SYLLABLES = "ka lo mi ter ban su ri ot el vun da pe".split()


def sentence(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 3))) for _ in range(words))


def documents(seed: int = 3) -> list[tuple[int | None, str | None, str]]:
    """(doc_id, text, score): null ids and texts, repeated rows, copies, shared passages, a long text.

    The third column has a name that operators use for results.
    """
    rnd = random.Random(seed)
    shared, base = sentence(rnd, 45), sentence(rnd, 120)
    texts = [sentence(rnd, rnd.randint(0, 90)) for _ in range(30)]
    texts += [base, base, base + " end", f"{sentence(rnd, 9)}\n{shared} {sentence(rnd, 9)}", f"{shared}\t{sentence(rnd, 50)}"]
    texts += ["", " \n\t", None, "one", "one two", "again " * 90, "a b c d e " * 20, "\x1f\xa0x\u2003y  é\u0301 ΑΣ İ", "x" * 5000]
    texts += [sentence(rnd, 20_000), "naïve 日本語 <|endoftext|> it's  12.5 \n\n end \n "]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, texts[4], "extra"), (None, None, "extra")]


SCHEMA = "doc_id long, text string, score string"
