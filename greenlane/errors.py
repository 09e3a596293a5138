"""Errors raised before a job writes anything."""


class SettingError(ValueError):
    """A setting is missing, unknown or invalid."""


class SourceError(ValueError):
    """A source table is missing or differs from its declared schema."""


def require_settings(**settings: object) -> None:
    """Raise ``SettingError`` listing any settings that are ``None`` or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise SettingError(f"missing setting: {', '.join(missing)}")
