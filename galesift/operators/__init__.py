"""DataFrame transformations, all keyed by ``park_id``."""
