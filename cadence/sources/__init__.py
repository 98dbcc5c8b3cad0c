"""File sources: song and log JSON, event CSV, and typed staging loads."""
