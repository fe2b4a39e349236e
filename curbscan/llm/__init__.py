"""Jobs that prepare documents for language-model training.

Each module holds one operator with its own general interface and the query
that applies it to the delivered ``documents`` or ``embeddings`` table.
"""

from curbscan.functions.udf import ship_by_value

ship_by_value(__name__)
