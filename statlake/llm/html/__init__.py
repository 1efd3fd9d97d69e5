"""Extract the main text of web pages with a recurrent network that labels each block using the whole page as context."""
