"""Labelled pages from which main-text extraction learns; all were made up for this purpose.

``data-is`` marks the text below an element as ``main`` or ``rest``, the nearest mark above
counting. The pages vary in how they mark up menus, notices, adverts, forms and comments;
some have no class names, no sections or nothing but the text.
"""

LABELLED_PAGES = (
    """<html><body data-is=rest><header><div class=logo>The Daily Harbour</div><nav><ul><li><a href=/>Home</a></li>
    <li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul></nav></header><main data-is=main><article><h1>Ferry line
    returns after ten years</h1><p>The old ferry crosses the bay again, and the first boat was full.</p><p>Tickets cost four
    crowns.</p><h2>What comes next</h2><p>A second boat is being built in the yard on the north shore, the harbour master
    said on Monday, and it should sail before the summer ends.</p></article></main><aside data-is=rest class=sidebar><h3>Most
    read</h3><ul><li><a href=/1>Storm closes the bridge</a></li><li><a href=/2>Market moves to the square</a></li></ul></aside>
    <footer><p>&copy; The Daily Harbour. All rights reserved.</p></footer></body></html>""",
    """<html><body data-is=rest><div id=cookie-notice class=notice><p>We use cookies to make this site work. By staying here
    you agree to that.</p><button>Accept</button></div><div class=menu><a href=/a>Start</a> <a href=/b>Recipes</a> <a
    href=/c>About</a></div><div class=content data-is=main><h1>Bread with three flours</h1><p>Mix the flours.</p><ul><li>Two cups
    of rye flour</li><li>One cup of spelt</li></ul><p>Leave the dough alone for a night, then bake it in a hot oven until the
    crust is dark.</p><blockquote>Good bread needs time.</blockquote></div><div class="ad banner"><p>Buy our new oven now, only this
    week at half the price.</p></div><div id=comments class=comments><h3>Comments</h3><div class=comment><p>I baked it twice and it
    was lovely both times, thank you.</p></div><div class=comment><p>Too dark for me.</p></div></div><div class=footer>Imprint
    | Contact</div></body></html>""",
    """<html><body data-is=rest><nav class=breadcrumb><a href=/>Home</a> &gt; <a href=/g>Garden</a></nav><article data-is=main><h1>Pruning
    old apple trees</h1><p>Cut in late winter.</p><p>Begin with the dead wood, then open the crown so that light reaches every
    branch, and stop before a third is gone.</p><div class=ad data-is=rest>Sharp shears for every garden, sent to your door the next day.</div><p>
    Paint large wounds.</p><table><tr><td>February</td><td>Crown</td></tr></table></article><section class=related><h2>Related articles</h2>
    <p><a href=/p>Planting pears</a></p><p><a href=/c>Cherry trees in pots</a></p></section><form class=newsletter><label>Your address</label><p>Get
    our letter every week.</p><input name=m></form><footer><ul><li><a href=/i>Imprint</a></li></ul></footer></body></html>""",
    """<html><body data-is=rest><div class=header><h1>Mountain club</h1><p>Walking since 1912</p></div><ul class=nav><li><a href=/t>Tours</a></li>
    <li><a href=/h>Huts</a></li></ul><div class=post data-is=main><h2>Two days on the ridge</h2><div>We left the hut at five, when the
    snow was still hard, and reached the first summit an hour later.</div><div>It was cold.</div><p>The way down is steep. Take a
    rope if you go with children.</p></div><div class=share><a href=/f>Share</a> <a href=/m>Mail</a></div><div class=respond><h3>Leave
    a reply</h3><form><p>Your name will be shown with your comment.</p></form></div><div class="widget sponsor"><p>Boots for every weather, tested
    by our members.</p></div><footer><p>Mountain club, Valley road 3. Write to us.</p></footer></body></html>""",
    """<html><body data-is=rest><header><p>City library</p></header><div class=alert><p>The library closes at noon today because of the
    heat.</p></div><main data-is=main><section><h1>Reading hours for children</h1><p>Every Tuesday.</p><p>Our readers bring picture books in six
    languages, and nobody has to sit still.</p></section><section><h2>How to join</h2><p>Just come, there is no list.</p><pre>Room 4, first floor</pre>
    </section></main><aside><p>New in our shelves this week, chosen by the staff for you.</p></aside><section class=comments><h2>Reader comments</h2><article
    class=comment><p>My son loves the stories about the bear, we come every week.</p></article></section><footer><p>Opening hours and directions</p>
    <p>&copy; City library</p></footer></body></html>""",
    """<html><body data-is=rest><nav><ul><li><a href=/x>x</a></li><li><a href=/w>weather</a></li></ul></nav><div class=ad>A new phone for a small
    price, today only.</div><article data-is=main><h1>Rain fills the lakes</h1><p><b>After a dry spring the lakes are full again.<br><p>Boats may go
    out.</p><p>Fishing starts in May, the county said.</p></article><footer>&copy; Lake news &middot; All about water.</footer></body></html>""",
    """<html><body data-is=rest><div class=topbar><a href=/l>Log in</a></div><div class=popup><p>Subscribe now and read everything for one
    month without paying.</p></div><div class=wrapper><div class=entry data-is=main><h1>A short history of glass</h1><p>Glass is old.</p><p>The first
    beads were made more than four thousand years ago, probably by accident, in a potter's kiln.</p><dl><dt>Kiln</dt><dd>A very hot
    oven</dd></dl><figure><figcaption>A green bead</figcaption></figure></div><div class=sidebar><h3>Tags</h3><a href=/g>glass</a> <a
    href=/h>history</a><p>Follow us for more stories like this one.</p></div></div><div class=promo><p>Our book on glass is out now, order
    it today.</p></div><footer><a href=/p>Privacy</a></footer></body></html>""",
    """<html><body data-is=rest><nav><a href=/>Start</a> <a href=/r>Reports</a></nav><article data-is=main><header><h1>The bridge opens in
    spring</h1><p>By the city desk, 4 March</p></header><p>The new bridge over the canal will open in April, three months earlier than planned, the builders
    said.</p><p>Buses go first.</p><ul><li><a href=/b1>Map of the new bus lines</a></li><li><a href=/b2>Plan of the bridge</a></li><li><a href=/b3>Report of the
    builders</a></li></ul><p>Cars may cross from May on, once the lights work.</p><footer><p>Corrected on 5 March: the bridge has two lanes.</p></footer></article>
    <footer><p>&copy; City desk</p></footer></body></html>""",
    """<html><body data-is=main><h1>How to sharpen a knife</h1><p>Wet the stone.</p><p>Hold the blade at a low angle and draw it towards you, ten times on each
    side, without pressing.</p><p>Wipe it dry.</p></body></html>""",
    """<html><body data-is=main><p>This page moved here from my old site.</p><p>I collect maps of railways that no longer run, and you may use all of them.</p></body></html>""",
    """<html><body data-is=rest><div><a href=/>Home</a> <a href=/m>Music</a> <a href=/k>Contact</a></div><div data-is=main><h1>Strings and wood</h1><div>A violin has about
    seventy parts.</div><div>Most of them are made of maple and spruce, which grow slowly in the cold and so have narrow rings.</div><div>Glue holds it together.</div></div>
    <div>&copy; 2019 Workshop</div></body></html>""",
    """<html><body data-is=rest><table><tr><td><a href=/1>Page one</a><br><a href=/2>Page two</a><br><a href=/3>Guest book</a></td><td data-is=main><h2>My garden in June</h2>The roses
    are out, and the beans have reached the top of their poles.<p>It rained for a week.<p>Next month I will show the pond, if the frogs let me near it.</td></tr></table>
    <center><a href=/top>Back to top</a></center></body></html>""",
    """<html><body data-is=rest><div id=navigation><ul><li><a href=/d>Documents</a></li><li><a href=/q>Questions</a></li></ul></div><div id=main><div class=text data-is=main><h1>Install
    the pump</h1><ol><li>Close the tap.</li><li>Take off the cover.</li><li>Put the pump in its place and turn the four screws until they hold.</li></ol><pre>pump --test</pre><p>See also
    <a href=/v>the valve</a> and <a href=/f>the filter</a>.</p><table><tr><th>Part</th><th>Size</th></tr><tr><td>Screw</td><td>4 mm</td></tr></table></div><div class=social><a
    href=/s>Share this page</a></div></div><div id=copyright>Pump works. All rights reserved.</div></body></html>""",
    """<html><body data-is=rest><header><a href=/>Kino</a><form class=search><label>Suche</label></form></header><article data-is=main><h1>Ein Film über den Winter</h1><p>Der Film beginnt im
    Schnee, und lange sagt niemand ein Wort.</p><p>Das ist schön.</p><h2>Die Musik</h2><p>Sie kommt erst spät, dann aber so laut, dass man den Schnee vergisst.</p></article><section
    class=reply><h2>Kommentare</h2><p>Mir war er zu lang, aber die Bilder sind gut.</p></section><footer>Impressum</footer></body></html>""",
    """<html><body data-is=rest><nav><a href=/>首页</a><a href=/n>新闻</a></nav><div class=article data-is=main><h1>湖边的春天</h1><p>今年的花开得很早。</p><p>湖边的树都绿了，孩子们在草地上放风筝，老人坐在长椅上晒太阳。</p></div><footer>版权所有</footer></body></html>""",
    """<html><body data-is=rest><header><a href=/>Harbour radio</a></header><article data-is=main><header><h1>Fog on the coast</h1></header><p>Ships wait outside the harbour until the fog
    lifts.</p><footer>By our weather desk</footer></article><footer>&copy; Harbour radio</footer></body></html>""",
    """<html><body data-is=rest><nav><a href=/>Home</a> <a href=/all>All notes</a></nav><div><article data-is=main><h1>Ink</h1><p>Black ink is made of soot and gum.</p></article></div></body></html>""",
    """<html><body data-is=rest><ul><li><a href=/>Home</a></li><li><a href=/w>Work</a></li></ul><section data-is=main><header><h2>Night trains</h2><p>Updated in May</p></header><p>Four night trains run
    to the south again.</p><p>Beds must be booked a week ahead, seats can be bought on the train.</p><footer><p>Thanks to all who sent corrections.</p></footer></section></body></html>""",
    """<html><body data-is=main><h1>Notes on bees</h1><p>They fly from March on.</p><ul><li>Keep the hive dry.</li><li>Leave them half of the honey.</li></ul></body></html>""",
    """<html><body data-is=rest><div><a href=/>Start</a> | <a href=/a>Archive</a></div><div data-is=main><h2>A walk by the river</h2><div>The path starts behind the mill.</div><div>After an hour you reach
    a bridge, where you can turn back or go on to the lake.</div></div><div><a href=/i>Imprint</a></div></body></html>""",
    """<html><body data-is=main><div>We are closed on Monday.</div><div>From Tuesday on the workshop is open again, and bicycles that were left here can be fetched.</div></body></html>""",
    """<html><body data-is=main><div><h1>Salt from the sea</h1></div><div>Sea water is led into flat ponds, where sun and wind dry it for some weeks until white crusts form.</div><div>Workers rake
    the salt into heaps and leave it to drain before it is carried to the barn, washed, ground and packed.</div><div>The best comes in August.</div><div>Rain ruins it.</div></body></html>""",
    """<html><body data-is=rest><div><div><a href=/>Home</a></div><div><a href=/t>Texts</a></div></div><div data-is=main><div>The lighthouse keeper</div><div>He climbed the stairs every evening at six, lit the lamp,
    and wrote the weather into a book that nobody but him ever opened in all those years.</div><div>Then he slept.</div><div>When the lamp was replaced by an electric one, he stayed on to look after the
    garden and the boat.</div></div><div><a href=/t2>Next text</a></div></body></html>""",
)
