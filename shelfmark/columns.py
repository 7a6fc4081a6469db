"""Column names of the article table, which the operators use as their defaults."""

ID = "row_id"
TITLE = "title"
SUMMARY = "summary"
TEXT = "documents"
CATEGORY = "categoria"

# Input text column for the models.
CONTENT = "content"

# The article fields. Two rows are duplicates when all four match.
ARTICLE_FIELDS = (TITLE, SUMMARY, TEXT, CATEGORY)

# Columns that only record provenance: the source file, and the names that Spark, pandas and this
# package give to the unnamed first CSV column.
INDEX_COLUMNS = ("file_id", "_c0", "Unnamed: 0", "source_index")
