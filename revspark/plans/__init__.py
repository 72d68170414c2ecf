"""Whole jobs over a data folder holding ``reviews``, ``product_lines`` and
``category_files``: the analytics and feature tables and every report on them."""
