"""Business rules as DataFrame transformations. Plans do not send requests or persist results."""
