"""Feed definitions: the API request for each feed and the mapping of its items to silver columns.

Every job is parameterized by a `Feed`, so adding a feed only requires a new definition here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

METADATA_KEY = "_pipeline_metadata"
# Source label written to bronze rows.
SOURCE_LABEL = "youtube_data_api_v3"
# Country codes to fetch when a run does not specify any.
DEFAULT_REGIONS = "US,GB,CA,DE,FR,IN,JP,KR,MX,RU"

ITEM_PREFIX = "items[]."


@dataclass(frozen=True)
class Field:
    """A silver column and its source mapping.

    ``path`` is relative to the payload root; item-level fields use the ``items[]`` prefix. If it is
    None, the value comes from the column of the same name in the source row. ``kind`` is a Spark
    data type, or ``json`` for a nested value that silver stores as a JSON string.
    """

    name: str
    path: str | None
    comment: str
    kind: str = "string"

    @property
    def data_type(self) -> str:
        return "string" if self.kind == "json" else self.kind

    @property
    def in_item(self) -> bool:
        return self.path is not None and self.path.startswith(ITEM_PREFIX)

    @property
    def in_response(self) -> bool:
        """Whether this is a response-level field, i.e. in the payload but outside its items."""
        return self.path is not None and not self.in_item

    @property
    def can_be_bad(self) -> bool:
        """Whether the cast can fail. Only string columns accept any JSON value."""
        return self.data_type != "string"


@dataclass(frozen=True)
class Feed:
    """A per-region API listing whose items are identified by the ``key`` column."""

    name: str
    key: str
    fields: tuple[Field, ...]
    endpoint: str
    parameters: tuple[tuple[str, str], ...]
    count_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def fields_named(self, names: Iterable[str]) -> list[Field]:
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in dict.fromkeys(names)]


def _item_field(name: str, path: str, comment: str, kind: str = "string") -> Field:
    return Field(name, ITEM_PREFIX + path, comment, kind)


_LINEAGE_FIELDS = (
    Field("ingestion_id", None, "Run that fetched this state"),
    Field("region", None, "Country whose list this state was taken from"),
)
_RESPONSE_FIELDS = (
    Field("search_etag", "etag", "Version tag of the whole response"),
    Field("response_type", "kind", "Resource type of the whole response"),
    Field(
        "ingestion_time",
        f"{METADATA_KEY}.ingestion_timestamp",
        "Start of the run",
        "timestamp_ntz",
    ),
)

# Silver columns in schema order, mapped to their API field paths.
VIDEOS = Feed(
    name="videos",
    key="song_id",
    fields=(
        _item_field("song_id", "id", "Video id; case matters"),
        *_LINEAGE_FIELDS,
        _item_field("song_etag", "etag", "Version tag of the video"),
        _item_field("song_kind", "kind", "Resource type of the item"),
        _item_field("song_tags", "snippet.tags", "Tags as a JSON array", "json"),
        _item_field("title", "snippet.title", "Video title"),
        _item_field("channel_id", "snippet.channelId", "Owning channel"),
        _item_field(
            "category_id", "snippet.categoryId", "Category id as the API spelled it"
        ),
        _item_field(
            "thumbnail_details", "snippet.thumbnails", "Images by size, as JSON", "json"
        ),
        _item_field("song_desc", "snippet.description", "Whole description"),
        _item_field(
            "song_published_dt",
            "snippet.publishedAt",
            "Publication in UTC",
            "timestamp_ntz",
        ),
        _item_field(
            "channel_title", "snippet.channelTitle", "Channel name; not unique"
        ),
        _item_field(
            "song_default_language",
            "snippet.defaultAudioLanguage",
            "Language of the audio",
        ),
        _item_field(
            "song_like_count", "statistics.likeCount", "Likes; null if hidden", "bigint"
        ),
        _item_field(
            "song_view_count", "statistics.viewCount", "Views; null if hidden", "bigint"
        ),
        _item_field(
            "song_comment_count",
            "statistics.commentCount",
            "Comments; null if off",
            "bigint",
        ),
        _item_field(
            "song_favourite_count", "statistics.favoriteCount", "Favourites", "bigint"
        ),
        _item_field(
            "song_duration", "contentDetails.duration", "Length as ISO 8601 text"
        ),
        _item_field("song_dimension", "contentDetails.dimension", "2d or 3d"),
        _item_field("song_definition", "contentDetails.definition", "hd or sd"),
        *_RESPONSE_FIELDS,
    ),
    endpoint="videos",
    parameters=(
        ("part", "snippet,statistics,contentDetails"),
        ("chart", "mostPopular"),
        ("maxResults", "50"),
    ),
    count_column="video_count",
)

CATEGORIES = Feed(
    name="categories",
    key="category_id",
    fields=(
        _item_field("category_id", "id", "Category number", "bigint"),
        *_LINEAGE_FIELDS,
        _item_field("category_etag", "etag", "Version tag of the category"),
        _item_field("category_kind", "kind", "Resource type of the item"),
        _item_field("category_title", "snippet.title", "Category name; not unique"),
        _item_field(
            "category_channel_id", "snippet.channelId", "Channel that made the category"
        ),
        _item_field(
            "category_assignable", "snippet.assignable", "Open to new videos", "boolean"
        ),
        *_RESPONSE_FIELDS,
    ),
    endpoint="videoCategories",
    parameters=(("part", "snippet"), ("hl", "en")),
)

FEEDS = (VIDEOS, CATEGORIES)
