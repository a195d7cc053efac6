"""Small documents shared by the tests of the corpus operators."""

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words, different for every seed."""
    out, x = [], seed * 7919 + 17
    for i in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[x >> 12 & 15] + str(x >> 20 & 63))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, non-ASCII, very long and without any blank."""
    return [None, "", " \n\t ", "one", "One  ONE\x0bone", "é" * 50, "a b\u00a0c\u2003d", "x" * 70_000, prose(1, 30), prose(1, 30),
            prose(1, 30) + "\n", prose(2, 9) + "\n" + prose(2, 9) + "\n\n" + prose(2, 9), prose(3, 6000), "<|endoftext|> it's 12 ok",
            "# * $ % & | < > !", "ÀÉ ßx ŒÆ", "line\nline\n \nline ", "\x1c\x1d a\x1eb"]
