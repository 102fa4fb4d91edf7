"""Input feed definitions: five delimited text feeds and three JSON Lines feeds."""

from linkloom.sources.formats import DelimitedFormat, Field, JsonLinesFormat

HITS = DelimitedFormat(
    feed="hits",
    separator=" ",
    fields=(
        Field("site"),
        Field("page"),
        Field("hits", "int"),
        Field("extra", required=False),
    ),
)

FACTS = DelimitedFormat(
    feed="facts",
    separator="\t",
    fields=(Field("subject"), Field("predicate"), Field("object")),
)

LINKS = DelimitedFormat(
    feed="links", separator=",", fields=(Field("src"), Field("dst"))
)

PERSONS = DelimitedFormat(
    feed="persons",
    separator=",",
    fields=(
        Field("person_id", "bigint"),
        Field("first_name"),
        Field("last_name"),
        Field("age", "int"),
    ),
)

CONTACTS = DelimitedFormat(
    feed="contacts",
    separator=",",
    fields=(
        Field("src", "bigint"),
        Field("dst", "bigint"),
        Field("rel"),
        Field("interactions", "int"),
    ),
)

WEIGHTS = JsonLinesFormat(
    feed="weights",
    fields=(
        Field("period"),
        Field("term_id", member="termId"),
        Field("topic_id", "bigint", member="topicId"),
        Field("weight", "double"),
    ),
)

VOCABULARY = JsonLinesFormat(feed="vocabulary", fields=(Field("id"), Field("term")))

PAPERS = JsonLinesFormat(
    feed="papers",
    fields=(
        Field("paper_id", "bigint", member="id"),
        Field("period", required=False),
        Field("title", required=False),
        Field("categories", "array<string>", required=False),
    ),
)
