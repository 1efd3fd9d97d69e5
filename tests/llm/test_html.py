import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from statlake.llm.batches import lengths_to_offsets
from statlake.llm.html import network
from statlake.llm.html.blocks import FEATURES, featurize_blocks, extract_leaf_blocks
from statlake.llm.html.extraction import extract_main_text, train_labeller
from statlake.llm.html.layouts import LayoutGenerator
from statlake.llm.queries import read
from tests.llm.support import to_sorted_tuples, generate_text, with_clashing_columns
from tests.support import tuples

# Handwritten test pages with layouts absent from the sample and generated data. Each contains the same article.
HEADLINE = "Harbour bridge reopens after repairs"
PARAGRAPHS = [
    "The harbour bridge opened to traffic again on Monday, eleven months after engineers found cracks in two of its "
    "piers and closed it overnight.",
    "Work took longer than planned.",
    "The council says that buses will return to their old routes next week, and that the ferry which stood in for the "
    "bridge will keep running until the end of the summer.",
]
BODY = "".join(f"\n  <p>{paragraph}</p>" for paragraph in PARAGRAPHS)
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/us>About us</a></ul>"
COMMENT = "I cross that bridge every day and I can tell you that the repairs were needed long before anyone looked."
COOKIE_NOTICE = "We use cookies to give you the best experience on our site. By going on you agree to our policy."
LAYOUTS = {
    "elements": f"""<header><h1>The Daily Tide</h1><nav>{NAV_LINKS}</nav></header><main><article><header><h1>{HEADLINE}</h1>
        </header>{BODY}<footer>Filed under <a href=/t>transport</a></footer></article><section id=comments><h2>Comments
        </h2><article><b>ann</b><p>{COMMENT}</p></article></section></main><aside><h3>Weather</h3><p>Rain is likely in
        the afternoon, with a fresh wind from the west.</p></aside><footer>&copy; The Daily Tide</footer>""",
    "blog": f"""<body class="single has-sidebar"><div id="page"><div class="cookie-bar"><p>{COOKIE_NOTICE}</p><button>OK
        </button></div><div id="mainMenu">{NAV_LINKS}</div><div id="content"><div class="post tag-social"><h2
        class="entry-title">{HEADLINE}</h2><div class="entry-content">{BODY}<div class="share">Share this story</div>
        </div></div><ol class="commentlist"><li><div class="comment-content"><p>{COMMENT}</p></div></ol>
        <form><label>Your name</label><input><textarea>Write here</textarea></form></div>
        <div id="footer">All rights reserved.</div></div>""",
    "unnamed": f"""<div class=x1>{NAV_LINKS}</div><div class=x2><h1>{HEADLINE}</h1>{BODY}</div><div class=x3><h4>Read more
        </h4><ul><li><a href=/1>Ferry fares to rise in spring</a><li><a href=/2>New cycle lanes</a></ul></div>
        <div class=x4>Copyright The Daily Tide. <a href=/p>Privacy</a></div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td><h1>{HEADLINE}</h1>{BODY}<td class=ads>Cheap boats for sale today.</table>",
    "advert inside": f"""<nav>{NAV_LINKS}</nav><article><h1>{HEADLINE}</h1><div class="ad-slot"><p>Try our coffee, roasted
        fresh every morning and sent to your door.</p></div>{BODY}</article><div role=dialog>{COOKIE_NOTICE}</div>""",
    "nothing else": f"<h1>{HEADLINE}</h1>{BODY}",
}
HTML_FRAGMENTS = [
    *"<>/&#;![-x9 \"'\x1c\xa0",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<tr>",
    "<a ",
    "<script>",
]
PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE = " ".join([HEADLINE, *PARAGRAPHS])


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return train_labeller(read(spark, sample.folder, "pages").filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b>\n c&nbsp;&amp;&#233;&#x1F600;&lt;p&gt;</p>", ["ab c &é😀<p>"]),
        ("<div>a<p>b<br>c<p>d</div>e", ["a", "b c", "d", "e"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->a<i hidden>h</i>",
            ["a"],
        ),
        ("<![if x]>a<![unknown]> < b</span><a href='x", ["a < b"]),
        ("<p>R&D", ["R&D"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_blocks_contain_only_visible_decoded_text(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_finite_features(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    features, _ = featurize_blocks([blocks])
    assert features.shape == (len(blocks), FEATURES) and np.isfinite(features).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.initial_weights(5, 3, rng).items()
    }
    features = rng.normal(size=(8, 5))
    offsets = lengths_to_offsets([3, 0, 4, 1])
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def compute_loss(name, delta):
        logits = network.logits(
            weights | {name: weights[name] + delta}, features, offsets
        )
        return np.nansum(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(weights, features, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_network_learns_labels_that_require_bidirectional_context():
    rng = np.random.default_rng(0)
    markers = np.sort(rng.permuted(np.tile(np.arange(12), (900, 1)), axis=1)[:, :2])
    positions = np.arange(12)[np.newaxis]
    features = (
        ((positions == markers[:, :1]) | (positions == markers[:, 1:]))
        .reshape(-1, 1)
        .astype(np.float32)
    )
    labels = ((positions > markers[:, :1]) & (positions < markers[:, 1:])).ravel()
    weights = network.fit(
        features[:9600],
        lengths_to_offsets([12] * 800),
        labels[:9600],
        width=8,
        epochs=10,
        seed=0,
    )
    assert (
        (network.logits(weights, features[9600:], lengths_to_offsets([12] * 100)) > 0)
        == labels[9600:]
    ).mean() > 0.99


def test_extracts_exact_articles_from_held_out_sample_pages(spark, sample, labeller):
    def extract_article(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    result = extract_main_text(read(spark, sample.folder, "pages"), labeller).select(
        "page_id", "text"
    )
    assert tuples(result) == to_sorted_tuples(
        (page["page_id"], extract_article(page["html"])) for page in sample["pages"]
    )


def test_extracts_exact_article_from_unseen_layouts(spark, labeller):
    pages = spark.createDataFrame(
        [(1, name, markup) for name, markup in LAYOUTS.items()], PAGE_SCHEMA
    )
    assert dict(
        extract_main_text(pages, labeller).select("url", "text").collect()
    ) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_held_out_layouts_with_unseen_vocabulary_are_labelled_accurately(labeller):
    layout_generator = LayoutGenerator(generate_text(0, 2000).split(), seed=99)
    pages, labels = zip(*(layout_generator.labelled_page() for _ in range(300)))
    assert (
        (network.logits(labeller, *featurize_blocks(pages)) > 0)
        == np.concatenate(labels)
    ).mean() > 0.98


def test_edge_case_pages_each_yield_one_row(spark, labeller):
    long_page = (
        f"<nav>{NAV_LINKS}</nav><article><h1>{HEADLINE}</h1>{BODY * 3000}</article>"
    )
    rows = [
        (1, None, None),
        (None, "", ""),
        (3, "u", "<script>"),
        (4, "u", long_page),
        (4, "u", long_page),
    ]
    rows += [(2, "u", f"<nav>{NAV_LINKS}</nav><footer>{COOKIE_NOTICE}</footer>")]
    result = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA)), labeller
    )
    long_text = " ".join([HEADLINE, *PARAGRAPHS * 3000])
    assert tuples(result.select("page_id", "text")) == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, ""),
        *[(4, long_text)] * 2,
    ]
