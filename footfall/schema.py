"""Column names and default settings shared by every job."""

EVENT_COLUMNS = ("category", "product", "user_id", "event_time", "event_type")
EVENT_SCHEMA = "category string, product string, user_id string, event_time timestamp_ntz, event_type string"

# Events have no primary key and timestamps are not unique, so the other columns act as tie-breakers.
EVENT_ORDER = ("event_time", "product", "category", "event_type")

SESSION_KEYS = ("user_id", "category")
START = "session_start_time"
END = "session_end_time"
SESSION_COLUMNS = (*SESSION_KEYS, START, END, "event_count")
SESSION_SCHEMA = f"user_id string, category string, {START} timestamp_ntz, {END} timestamp_ntz, event_count bigint"

# Maximum inactivity gap within a session, in seconds, and the number of ranks in a top-products report.
DEFAULT_GAP = 300
DEFAULT_TOP_N = 10

# Event types for the steps of the purchase funnel.
OPEN_PAGE = "open_page"
CART_ADD = "cart_add"
CHECKOUT = "checkout"
