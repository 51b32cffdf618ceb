"""Rule suite testing: generate orders, inject known defects and score how well the rules detect them."""
