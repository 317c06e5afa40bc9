"""Text preprocessing for language-model training: filtering, deduplication, search, formatting and packing.

Document operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. They handle edge
cases consistently:

- Null text is treated as empty, and stays null wherever the text is returned.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
- Rows with the same ID and text count as one document, and each row gets that document's result.
- Other columns pass through, unless an output column of the same name replaces them.
- Empty input produces empty output.
"""

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
