"""User-editable TOML configuration for alert rules and notification routes."""
