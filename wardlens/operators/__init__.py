"""Domain-agnostic DataFrame operators. Clinical names are supplied by ``wardlens.plans``."""
