"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

from riskloom.workspace import register_module_by_value

register_module_by_value(__name__)
