"""Operations that prepare text for language-model training.

Each module holds one operation with a general DataFrame interface; ``queries``
applies them to whole tables with production settings.  Nothing outside this
package imports it.
"""
