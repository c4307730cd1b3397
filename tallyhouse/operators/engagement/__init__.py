"""Messages, wishlist alerts and customer support."""
