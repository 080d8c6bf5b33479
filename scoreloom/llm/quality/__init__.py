"""An interpretable document quality classifier. See ``classifier`` for the operator."""
