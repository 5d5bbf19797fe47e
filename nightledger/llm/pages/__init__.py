"""Extract the main text of web pages by diffing each against its nearest page on the same host.

Pages with similar URLs share a template. Lines that appear in both pages in the same order are
therefore treated as boilerplate, and the remaining lines as content.
"""

from nightledger.llm.pages.differencing import extract_main_text

__all__ = ["extract_main_text"]
