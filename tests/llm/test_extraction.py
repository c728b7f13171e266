"""Main texts of pages.  All pages are made up for the tests."""

import random
import time

import pytest

from oeeforge.llm.extraction import main_text

STORY = "<p>The harbour opened again on Monday.</p><p>Ships had waited for three days.</p>"
TEXT = "The harbour opened again on Monday.\n\nShips had waited for three days."


def long_text(seed: int, n: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{STORY}</article><div id=comments>" + "".join(f"<p>{long_text(k, 40)}</p>" for k in range(30)) + "</div>",
        f"<div>{STORY}</div><div class=sidebar><p>{long_text(1)}</p></div>",
        f"<article>{STORY}<div class=ad><p>{long_text(2)}</p></div></article>",
        f"<form action=/page><input type=hidden><div>{STORY}</div><button>Send</button></form>",
        f"<div>{STORY}</div><form><p>Write to us</p><label>Name</label><input></form>",
        f"<![if IE]><![x[ a ]]><![-- x --]><article>{STORY}</article><![ foo",
    ],
)
def test_only_the_article_is_left(page):
    assert main_text(f"<html><body>{page}") == TEXT


def test_every_article_is_kept_but_previews_are_not():
    other = long_text(3, 30)
    preview = "<article><a href=/x>Another story that is told elsewhere</a></article>"
    assert main_text(f"<article>{STORY}</article><article><p>{other}</p></article>{preview}") == f"{TEXT}\n\n{other}"


def test_text_beside_the_densest_part_is_kept():
    parts = [long_text(k, 50) for k in range(4)]
    menu = "<ul>" + "<li><a href=/x>Other page</a></li>" * 20 + "</ul>"
    page = f"<body>{menu}<div><div><p>{parts[0]}</p></div><div><p>{parts[1]}</p><p>{parts[2]}</p></div><p>{parts[3]}</p></div>"
    assert main_text(page) == "\n\n".join(parts)


def test_deeply_nested_and_misplaced_tags_take_linear_time():
    start = time.monotonic()
    assert main_text("<p>" + "<b>x</i>" * 40_000).count("x") == 40_000
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert time.monotonic() - start < 10
