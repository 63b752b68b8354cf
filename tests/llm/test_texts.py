"""Chat formatting, token counts and main-text extraction on made-up input."""

from __future__ import annotations

import os
import random
import sys
import time

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import documents, frame

from grimoire.llm import chat, main_text, token_counts


def test_conversations_parse_back(spark):
    """The turns are made up; most of them contain what the template itself uses."""
    texts = ["hello", None, "", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|> <\\| <|", "a\n\nb ", "$1 \\", "<|line|>"]
    rows = [(i % 3, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts * 3)]
    rows += [(3, 1, "odd\nrole<|", "x"), (3, 1, "odd\nrole<|", "x"), (3, None, None, "y"), (None, 1, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    read = {r.conv_id: r for r in formatted.select("*", chat.parse_turns(formatted.formatted).alias("turns")).collect()}
    for conv_id in (None, 0, 1, 2, 3):
        expected = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        assert [tuple(t) for t in read[conv_id].turns] == [(role, text) for _, role, text in expected]
        assert read[conv_id].formatted.count(chat.TURN_END) == len(expected) == read[conv_id].formatted.count(chat.TURN_START)
        assert "".join(piece.text for piece in read[conv_id].segments) == read[conv_id].formatted
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_automaton_equals_greedy_matching(seed):
    dice = random.Random(seed)
    tokens = {bytes(dice.choice(b"abc") for _ in range(dice.randint(1, 6))) for _ in range(40)} | ({b"a", b"b", b"c"} if seed % 2 else set())

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in tokens), 0)
            if not size:
                return 1
            word, count = word[size:], count + 1
        return count

    words = [bytes(dice.choice(b"abcd" if seed == 4 else b"abc") for _ in range(dice.randint(1, 30))) for _ in range(500)]
    ends = np.cumsum([len(word) for word in words])
    counts = token_counts.TokenAutomaton.build(tokens).count(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends)
    assert counts.tolist() == [greedy(word) for word in words]


@pytest.mark.parametrize("size", [100, 254, 255, 256, 300, 600, 70_000])
def test_long_tokens_pop_many_at_once(size):
    """After ``size`` a's only a b completes the long token; anything else leaves single a's."""
    automaton = token_counts.TokenAutomaton.build([b"a", b"c", b"a" * size + b"b"])
    words = [b"a" * size + b"c", b"a" * size + b"b", b"a" * (size + 2) + b"b", b"a" * size]
    ends = np.cumsum([len(word) for word in words])
    counts = automaton.count(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends)
    assert counts.tolist() == [size + 1, 1, 3, size]


def test_token_counts_of_documents(spark):
    rows = documents(n=10)
    single = token_counts.count_tokens(frame(spark, rows), [bytes([b]) for b in range(256)])
    assert sorted(map(repr, ((r.doc_id, r.n_tokens) for r in single.collect()))) == sorted(
        repr((doc_id, len((text or "").encode()))) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def trees(spark):
    pages = [(i, f"<p>{' '.join(f'word{j}' for j in range(i, i + 80))}. Then more.</p>") for i in range(50)]
    return main_text.train_extractor(spark.createDataFrame(pages, "page_id long, html string"))


def test_training_reads_whole_pages(spark, monkeypatch):
    pages = [(i, f"<style>{'p {} ' * 8_000}</style><p>words of page {i % 3}</p>") for i in range(6)] + [(6, None), (7, ""), (8, "<br>")]
    seen, layout = [], main_text._layout
    monkeypatch.setattr(main_text, "LAYOUTS", 20)
    monkeypatch.setattr(main_text, "_layout", lambda texts, dice: seen.append(texts) or layout(texts, dice))
    main_text.train_extractor(spark.createDataFrame(pages, "page_id long, html string"))
    assert sorted(seen[0]) == [f"words of page {i}" for i in range(3)]


def test_main_text_of_made_up_pages(spark, trees):
    sentence = "The keeper of the house went out, and nobody saw them again for a long time."
    pages = [
        (1, f"<body><nav><a href=/>Home</a> <a href=/x>News</a></nav><article><h1>A &amp; B</h1><p>{sentence}<p>{sentence}<!-- no --></article>"
            f"<div class=comments><p>{sentence}</p></div><footer>Imprint</footer>"),
        (2, f"<div class='cookie-notice'>Accept?</div><main><p>So<b>me</b>  text.\n {sentence}</p><script>var a='</p>';</script><p>{sentence}</p></main>"),
        (3, None), (4, ""), (5, "<<<>>> < a"), (6, "<div>" * 3000),
    ]
    docs = spark.createDataFrame([(*page, "t", "r") for page in pages], "page_id long, html string, text string, row string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(docs, trees).collect()}
    assert found[1] == f"A & B {sentence} {sentence}"
    assert found[2] == f"Some text. {sentence} {sentence}"
    assert found[3] == found[4] == found[6] == ""


@pytest.mark.parametrize("source, expected", [
    ("<p>a</p><template><div><section><div><p>no</p></div></section></div></template><p>b", "a b"),
    ("<svg><g><g><g><text><tspan>no</tspan></text></g></g></g></svg><button><div><div><b><i>no</i></b></div></div></button><p>b", "b"),
    ("<html><head><meta charset=utf-8><title>no</title><body><p>a</p><div><div><p>b", "a b"),
    ("<html><head><link href=x><p>a</p><p>b", "a b"),
    ("<head><template><p>no</p></template><style>no</style> words <b>here</b>", "words here"),
    ("<html><head><title>no</title></head><body>a<p>b", "a b"),
    ("<svg class=icon /><p>a</p><svg><path d=x><p>b</p><svg><foreignObject><div><p>no</p></div></foreignObject></svg>c", "a b c"),
    ("<p>a</p><!-- <p>no</p> > no", "a"),
    ("<div><b>a</i></p></b> b</section></div> c <a href=x", "a b c <a href=x"),
    ("<button>no<button>no</button><p>a</p><select><option>no<select><p>b", "a b"),
])
def test_silent_elements_of_any_depth(source, expected):
    page = main_text.Page(source)
    assert page.text(np.ones(len(page.nodes), dtype=bool)) == expected


SENTENCE = "The keeper of the house went out, and nobody saw them again for a long time."


@pytest.mark.parametrize("source, expected", [
    (f"<table><tr><td><p>{SENTENCE}</p></td></tr></table>", SENTENCE),
    (f"<table><tr><td colspan=2><a href=/>Home</a> <a href=/n>News</a></td></tr><tr><td class=menu><a href=/a>One</a><br><a href=/b>Two</a></td>"
     f"<td><h1>A title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></td></tr><tr><td colspan=2 class=footer>Imprint</td></tr></table>", f"A title {SENTENCE} {SENTENCE}"),
    ("<body><p>Closed today.</p><footer>Imprint</footer></body>", "Closed today."),
    ("<body><div class=content><p>Closed today.</p></div><div class=footer>Imprint</div></body>", "Closed today."),
    (f"<article><p>{SENTENCE}</p><table><tr><th>Year</th></tr><tr><td>2001</td></tr></table><p>{SENTENCE}</p></article>", f"{SENTENCE} Year 2001 {SENTENCE}"),
])
def test_tables_and_short_articles(trees, source, expected):
    page = main_text.Page(source)
    assert page.text(page.decode(trees.log_odds(page.features()))) == expected


@pytest.mark.parametrize("part", ["<div><span>", "<div><b>x</i></p>", "<svg><g><p>", "<li><i><a href=x>"])
def test_reading_time_grows_with_the_page_not_its_depth(part):
    def seconds(times):
        begin = time.perf_counter()
        main_text.Page(part * times)
        return time.perf_counter() - begin

    assert seconds(50_000) < 40 * seconds(5_000) + 1


def test_nothing_inside_a_dropped_node_is_kept(trees):
    dice = random.Random(8)
    right = 0
    for _ in range(60):
        layout = main_text._layout(["Some real words, and then a few more of them. " * 9], dice)
        page = main_text.Page(layout.replace(" data-main", ""))
        kept = page.decode(trees.log_odds(page.features()))
        assert all(not kept[at] or kept[node[0]] for at, node in enumerate(page.nodes) if at)
        right += "data-main" in layout and kept.any()
    assert right == 60
