"""Data sources: streaming message feeds and folders of exported tables."""

# By default, a file stream silently ignores files more than a week older than the newest one it
# has seen, such as files copied in with their modification time preserved.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
