"""Column expressions over parsed game records."""

from rookery.functions.tags import (
    RECORD_COLUMNS,
    STANDARD_CLASSES,
    TAG_COLUMNS,
    event_class,
    in_scope,
    is_standard,
    player_id,
    rating_value,
    tag_arrays,
    tag_values,
    with_tags,
    winner_code,
)
