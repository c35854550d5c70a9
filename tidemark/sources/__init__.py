"""Sources: landed tables, landed portal pages, message topics and the live paged API."""
