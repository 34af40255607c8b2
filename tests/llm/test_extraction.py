import functools
import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumaframe.llm import extraction, jobs
from lumaframe.llm.extraction import extract_main_text
from lumaframe.llm.host_repeats import HostJudge
from lumaframe.llm.html_blocks import parse_page
from lumaframe.llm.packed_numbers import pack_lists, unpack_lists
from lumaframe.llm.suffix_array import TokenStream, suffix_array
from lumaframe.llm.words import sizes_to_offsets
from tests.llm.support import (
    LONG_TEXT,
    bag,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import read_rows

# Synthetic page templates. The first has no tags or classes that identify boilerplate.
NON_SEMANTIC_TEMPLATE = """<div class=a><div>Welcome to the daily paper of our town</div></div>
<div class=b><div class=c><h1>{title}</h1><p>{first}<div class=d>{advert}</div><p>{second}
<p>Thank you for reading, and please come back again tomorrow.</div>
<div class=e><p>{comment}</p></div></div>
<div class=f>Printed on day {n} by the town's own press</div>"""
SEMANTIC_TEMPLATE = """<body class="has-sidebar"><header><h1>The paper</h1></header><nav>{comment}</nav><main>
<article><header><h1>{title}</h1><p>By writer {n}</header>
<p>{first}<div class="adSlot">{advert}</div>
<p>{second}<p>Thank you for reading, and please come back again tomorrow.
<section id=comments><article>{comment}</article></section><form>Reply {n}</form></article>
<article>{advert}</article></main><aside>{comment}</aside><footer>Day {n}"""
TABLE_LAYOUT_TEMPLATE = """<div id=header><h1>Paper</h1></div><table><tr><td><a href=/>Home</a> <a href=/>News</a>
<td><div class=post-header><h1>{title}</h1></div><div>{first}<br><br>{second}</div>
<td><article>{advert}</article></table><div class=userComments>{comment}</div>"""

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=12)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<h1 class=banner>Paper</h1><p>See <a href=x>this page</a><p>or not": "See this page or not",
    "<nav>Home</nav><footer>End</footer>": "",
    "<title>T</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- c --></p>": "ab",
    "<article><h1>A &amp; B</h1><p>x\n\t y<br>z &lt;b&gt; &#233;&#x1F642;": "A & B x y z <b> é🙂",
    "<article><p>un<b>bro</b>ken<ul><li>one<li><a href=x>two</a></ul>": "unbroken one two",
    "<form><div class='with-menu sidebar'><main><p>kept<p hidden>not</main></div></form>": "kept",
    "<form><article><h2>Title</h2><p>Body</article><footer>End</footer></form>": "Title Body",
    "<form><div><h2>Title</h2><p>The body</div></form>": "Title The body",
    "<div class='content share-enabled'><article><h2>Title</h2><p>Body": "Title Body",
    "<article><h1>A</h1><section id=related-work>b</section><section id=social-policy>c": "A b c",
    "<article><h1>A</h1><table><tr class=header><th>b<tr><td class=comment>c</table>": "A b c",
    "<article><pre>a <span class=hljs-comment>b</span></pre><code><i class=comment>c": "a b c",
    "<article><p>short</article><div>a far longer text that stands beside the article": "short",
    "<P title='a>b' data-x=\"<p>\">1 < 2<svg/> <?x?>3<SCRIPT>'<!--'</Script> 4<p cut": "1 < 2 3 4",
    "<![broken <p>x</p></div></b><p>y": "x y",
    f"<article>{'<div>' * 5_000}{LONG_TEXT}": LONG_TEXT,
}


def create_pages_df(spark, rows: list[tuple]):
    schema = "page_id int, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def make_site_pages(
    template: str, host: str, n_pages: int
) -> tuple[list[tuple], Counter]:
    """Generate pages with rotating ads and long comments. Pages 0 and 1 have the same article."""
    rng = random.Random(14)
    ads = [random_text(rng, 12) for _ in range(3)]
    rows = []
    expected = Counter()
    for n in range(n_pages):
        article = [
            random_text(random.Random(f"{max(n, 1)} {size}"), size)
            for size in (5, 60, 40)
        ]
        fields = dict(
            zip(["title", "first", "second"], article), comment=random_text(rng, 150)
        )
        url = f"https://user@{host.upper() if n % 2 else host}:80/{n}"
        rows.append((n, url, template.format(n=n, advert=ads[n % 3], **fields)))
        expected[url, " ".join(article)] += 1
    return rows, expected


@pytest.mark.parametrize("group_pages", [1, 40, 512])
def test_removes_boilerplate_by_repeats_and_markup_for_any_host_size(
    spark, group_pages
):
    hosts = [
        (NON_SEMANTIC_TEMPLATE, "town.example", 120),
        (SEMANTIC_TEMPLATE, "city.example", 12),
        (TABLE_LAYOUT_TEMPLATE, "a.example", 4),
    ]
    pages, articles = zip(*[make_site_pages(*host) for host in hosts])
    result = extract_main_text(
        create_pages_df(spark, sum(pages, [])), group_pages=group_pages
    )
    assert bag(result, "url", "text") == sum(articles, Counter())


@pytest.mark.parametrize("group_pages", [3, 50, 512])
def test_host_support_counts_are_exact_regardless_of_partitioning(spark, group_pages):
    """Check the thresholds: a line is template text in 70 of 100 articles and a repeat in 2, but no fewer."""
    rng = random.Random(15)
    rows = []
    expected = Counter()
    lines = {support: random_text(rng, 12) for support in (70, 69, 2, 1)}
    markup = {
        70: "<p>{}</p>",
        69: "<p>{}</p>",
        2: "<ul><li>{}</ul>",
        1: "<ol><li>{}</ol>",
    }
    for n in range(100):
        html_parts = [f"<h1>Title{n}</h1>"]
        expected_parts = [f"Title{n}"]
        for support, line in lines.items():
            unique_text = random_text(rng, 60)
            has_line = n < support
            html_parts += [
                f"<p>{unique_text}</p>",
                markup[support].format(line) * has_line,
            ]
            expected_parts += [unique_text] + [line] * (has_line and support in (69, 1))
        # A third of the rows are near-duplicates of the first article.
        for copy in range(51 if n == 0 else 1):
            rows.append(
                (len(rows), "//big.example", "".join(html_parts) + f"<!-- {copy} -->")
            )
            expected[rows[-1][0], " ".join(expected_parts)] += 1
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert bag(result, "page_id", "text") == expected


@pytest.mark.parametrize("group_pages", [16, 512])
def test_removes_ads_repeated_on_two_pages_of_large_host(spark, group_pages):
    rng = random.Random(16)
    rows = []
    expected = Counter()
    ads = [random_text(rng, 80) for _ in range(200)]
    for n in range(400):
        body = random_text(rng, 40)
        page = f"<h1>Title{n}</h1><div class=d>{ads[n % 200]}</div><p>{body}"
        rows.append((n, "//big.example", page))
        expected[n, f"Title{n} {body}"] += 1
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert bag(result, "page_id", "text") == expected


@pytest.mark.parametrize("group_pages", [7, 512])
def test_removes_notices_and_ads_per_template_within_host(spark, group_pages):
    rng = random.Random(17)
    rows = []
    expected = Counter()
    notices = [random_text(rng, 12) for _ in range(2)]
    ads = [random_text(rng, 90) for _ in range(2)]
    shared_bodies = [random_text(rng, 60) for _ in range(10)]
    for n in range(20):
        bodies = [random_text(rng, 60) for _ in range(3)]
        ad = f"<div class=x>{ads[n % 2]}</div>"
        # One article quotes the notice of another template.
        quotation = notices[0] if n == 0 else random_text(rng, 12)
        templates = [
            ("article class=a", f"<p>{bodies[0]}{ad}<p>{notices[0]}", bodies[0]),
            ("div class=b", f"<p>{bodies[1]}<p>{notices[1]}", bodies[1]),
            (
                "article class=c",
                f"<p>{bodies[2]}<p>{quotation}",
                f"{bodies[2]} {quotation}",
            ),
            (
                "main",
                f"<h2>By{n}</h2><p>{shared_bodies[n // 2]}{ad}",
                f"By{n} {shared_bodies[n // 2]}",
            ),
        ]
        for wrapper, markup, text in templates:
            title = f"Title{len(rows)}"
            expected[len(rows), f"{title} {text}"] += 1
            rows.append(
                (len(rows), "//mixed.example", f"<{wrapper}><h1>{title}</h1>{markup}")
            )
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert bag(result, "page_id", "text") == expected


@pytest.mark.parametrize("group_pages", [3, 512])
def test_keeps_unique_item_next_to_repeated_sibling_and_both_equal_length_blocks(
    spark, group_pages
):
    rng = random.Random(18)
    rows = []
    expected = Counter()
    shared_item = random_text(rng, 30)
    for size in (7, 8, 40):
        for _ in range(size):
            title, body, quote, item = (
                random_text(rng, n_words) for n_words in (3, 50, 50, 8)
            )
            page = f"<article><h1>{title}</h1><p>{body}<div>{quote}</div><li>{shared_item}<li>{item}"
            expected[
                len(rows),
                " ".join([title, body, quote, *[shared_item] * (size < 8), item]),
            ] += 1
            rows.append((len(rows), f"//{size}.example", page))
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert bag(result, "page_id", "text") == expected


def test_false_positive_candidates_do_not_affect_output(spark, monkeypatch):
    monkeypatch.setattr(
        extraction, "HostJudge", functools.partial(HostJudge, short_bits=2)
    )
    rows, articles = make_site_pages(NON_SEMANTIC_TEMPLATE, "town.example", 30)
    assert (
        bag(
            extract_main_text(create_pages_df(spark, rows), group_pages=4),
            "url",
            "text",
        )
        == articles
    )


def test_pages_of_split_host_are_parsed_and_shuffled_once(spark, tmp_path):
    create_pages_df(
        spark, make_site_pages(NON_SEMANTIC_TEMPLATE, "town.example", 30)[0]
    ).write.parquet(str(tmp_path / "pages"))
    result = extract_main_text(
        spark.read.parquet(str(tmp_path / "pages")), group_pages=10
    )
    assert len(result.collect()) == 30
    final_plan = get_executed_plan(result).split("== Initial Plan ==")[0]
    assert 1 <= final_plan.count("ArrowEvalPython [pack_pages(") <= 2
    assert "hashpartitioning(task" not in final_plan


def test_repeats_are_counted_per_host(spark):
    rows = [
        (n, f"//host{n}.example", page)
        for n, _, page in make_site_pages(NON_SEMANTIC_TEMPLATE, "x", 6)[0]
    ]
    result = extract_main_text(create_pages_df(spark, rows))
    assert all("Thank you" in row.text for row in result.collect())


@pytest.mark.parametrize("group_pages", [1, 512])
def test_edge_case_pages(spark, group_pages):
    rows = [(n, None, page) for n, page in enumerate(SINGLE_PAGE_CASES)]
    rows += [
        (None, "no host", "just text"),
        *[(77, "http://twice.example", "just text")] * 2,
    ]
    rows += [(78, "http://blank.example", None), (79, "http://blank.example", "")]
    expected = [
        (n, url, SINGLE_PAGE_CASES[page], len(SINGLE_PAGE_CASES[page]))
        for n, url, page in rows
    ]
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert bag(result) == Counter(expected)
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", SEMANTIC_TEMPLATE) + [*"<>&#;!-[?/x", "<li>", "<td>"]
        )
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_parses_arbitrary_markup(fragments):
    page = parse_page("".join(fragments))
    assert all(b.element.first <= n < b.element.last for n, b in enumerate(page.blocks))


@given(st.lists(SYMBOL_LISTS, min_size=1, max_size=4), st.integers(1, 6))
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_array_and_repeat_counts_match_brute_force(pages, length):
    symbols = [symbol for page in pages for symbol in page]
    starts, _ = suffix_array(np.array(symbols, int), depth=max(1, len(symbols)))
    assert starts.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )

    def count_support(page: list[int], position: int) -> int:
        starts = range(
            max(0, position - length + 1), min(position, len(page) - length) + 1
        )
        windows = [bytes(page[start : start + length]) for start in starts]
        return max(
            [1, *(sum(window in bytes(other) for other in pages) for window in windows)]
        )

    hashes = np.random.default_rng(0).integers(2**63, size=3).astype(np.uint64)
    stream = TokenStream(hashes[symbols], sizes_to_offsets([*map(len, pages)]), length)
    expected = [
        count_support(page, position) for page in pages for position in range(len(page))
    ]
    for min_support in range(2, len(pages) + 2):
        substrings, anchors, counts = stream.count_substrings(np.ones(len(pages), bool))
        actual = stream.spread(
            stream.look_up(
                substrings[counts >= min_support], counts[counts >= min_support]
            )
        )
        assert set(anchors) == set(stream.anchors())
        assert actual.tolist() == [n if n >= min_support else 0 for n in expected]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))), st.booleans())
@settings(max_examples=200, deadline=None, database=None)
def test_packed_lists_round_trip(lists, delta_encode):
    values = np.array(sum(lists, []), np.int64)
    offsets = sizes_to_offsets([*map(len, lists)])
    unpacked = unpack_lists(pack_lists(values, offsets, delta_encode), delta_encode)
    assert [part.tolist() for part in unpacked] == [values.tolist(), offsets.tolist()]


def plain_blocks(markup: str, tag: str) -> list[list[str]]:
    """Return each block as ``[tag, *words]``, using ``tag`` for every block except the headline."""
    fragments = re.split("(?=</?(?:p|nav|h1|div|footer)[ >])", markup)
    word_lists = [
        html.unescape(re.sub("<[^>]*>", " ", fragment)).split()
        for fragment in fragments
    ]
    return [
        ["<h1>" if "<h1>" in fragment else tag, *words]
        for fragment, words in zip(fragments, word_lists)
        if words
    ]


def article_of(page: str) -> str:
    markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def test_job_extracts_articles_from_sample_pages(spark, medium):
    pages = read_rows(medium, "pages")
    expected = Counter((row["page_id"], article_of(row["html"])) for row in pages)
    assert bag(jobs.extract_pages(spark, medium), "page_id", "text") == expected


@pytest.mark.parametrize("group_pages", [32, 512])
def test_repeat_detection_alone_matches_brute_force_on_sample_pages(
    spark, medium, group_pages
):
    """Flatten menus, ads and footers into non-semantic siblings of the headline and paragraphs."""
    host_pages = [
        (row["url"].split("/")[2].lower(), row["html"])
        for row in read_rows(medium, "pages")
    ]
    ((largest_host, _),) = Counter(host for host, _ in host_pages).most_common(1)
    unique_pages = {
        tuple(article_of(p).split()[:3]): p
        for host, p in host_pages
        if host == largest_host
    }
    pages = []
    for page in unique_pages.values():
        parts = re.split("</?article>", page.partition("<body>")[2])
        pages.append(sum(map(plain_blocks, parts, ["<div>", "<p>", "<div>"]), []))

    streams = [sum(page, []) for page in pages]
    windows = [
        [tuple(tokens[n : n + 6]) for n in range(len(tokens) - 5)] for tokens in streams
    ]
    support = Counter(
        window for page_windows in windows for window in set(page_windows)
    )
    expected = []
    for page, page_windows in zip(pages, windows):
        covered = {
            n + offset
            for n in range(len(page_windows))
            if support[page_windows[n]] > 1
            for offset in range(6)
        }
        end, kept_words = 0, []
        for tag, *words in page:
            end += 1 + len(words)
            repeat_ratio = len(
                covered.intersection(range(end - len(words), end))
            ) / len(words)
            kept_words += [] if tag == "<div>" and repeat_ratio >= 0.7 else words
        expected.append(" ".join(kept_words))

    def render_html(page: list[list[str]]) -> str:
        return "".join(
            f"{tag}{html.escape(' '.join(words))}</{tag[1:]}" for tag, *words in page
        )

    rows = [(n, "//plain.example", render_html(page)) for n, page in enumerate(pages)]
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    assert [row.text for row in sorted(result.collect())] == expected
    assert (
        np.mean(np.array(expected) == [*map(article_of, unique_pages.values())]) >= 0.95
    )
