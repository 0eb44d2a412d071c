"""Table definitions for a text corpus."""

from dugout.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id",),
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", ("doc_id",), "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", ("item_id",), "item_id bigint, text string")
EMBEDDINGS = Table("embeddings", ("vec_id",), "vec_id bigint, embedding array<float>")
PAGES = Table("pages", ("page_id",), "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations",
    ("conv_id", "turn"),
    "conv_id bigint, turn bigint, role string, text string",
)
