"""Split each company's business scope into a list of terms."""

from pyspark.sql import DataFrame

from firmograph.functions.text import join_non_null, split_on_any, remove_substrings

# The headings "licensed items:" and "general items:", and the punctuation between terms.
HEADINGS = ("许可项目：", "一般项目：")
TERM_SEPARATORS = "、；;:：，,。.^*＊〓#"


def _remove_bracketed_text(text: str) -> str:
    """Remove every matched pair of brackets and its contents, at any nesting depth.

    The input is split into bracket and text tokens, and a stack tracks the unclosed segments.
    A closing bracket pops the stack; unmatched brackets are preserved.
    """
    popped_stack = "slice(open, 1, size(open) - 1)"
    merge_expr = (
        "CASE WHEN piece = '（' THEN array_append(open, piece) "
        f"WHEN piece = '）' AND size(open) > 1 THEN {popped_stack} "
        f"ELSE array_append({popped_stack}, element_at(open, -1) || piece) END"
    )
    tokens = f"regexp_extract_all({text}, '[（）]|[^（）]+', 0)"
    return f"aggregate({tokens}, array(''), (open, piece) -> {merge_expr}, open -> array_join(open, ''))"


def extract_scope_terms(masters: DataFrame) -> DataFrame:
    """Return ``terms`` and ``term_count`` for every master record with a non-null ``op_scope``.

    Bracketed notices are removed only if the brackets are balanced; otherwise the end of a
    notice is ambiguous.
    """
    normalised_scope = remove_substrings(
        "translate(op_scope, '(【)】', '（（））')", *HEADINGS
    )
    scopes = masters.filter("op_scope IS NOT NULL").selectExpr(
        "ent_id", f"{normalised_scope} AS scope"
    )
    is_balanced = "regexp_count(scope, '（') = regexp_count(scope, '）')"
    cleaned_scope = remove_substrings(
        f"IF({is_balanced}, {_remove_bracketed_text('scope')}, scope)", " "
    )
    terms_df = scopes.selectExpr(
        "ent_id",
        f"array_remove({split_on_any(cleaned_scope, TERM_SEPARATORS)}, '') terms",
    )
    return terms_df.selectExpr(
        "ent_id", f"{join_non_null('terms')} AS terms", "size(terms) AS term_count"
    )
