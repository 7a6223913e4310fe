"""Input table definitions and schemas for a text corpus."""

from chatpulse.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = InputTable("pages", "page_id bigint, url string, html string")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
